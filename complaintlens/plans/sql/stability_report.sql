SELECT product, month, actual, expected, stability_ratio, ratio_text, status FROM report
