"""Models fitted to the markets table. Only coefficients and centroids are collected to the driver."""
