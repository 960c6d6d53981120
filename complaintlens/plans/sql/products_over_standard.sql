SELECT product, month, actual, expected, stability_ratio, actual - expected AS excess
FROM report WHERE status = 'ok' AND stability_ratio < 0
