SELECT product, mode, avg_rating, priority FROM modes
