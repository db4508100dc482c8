"""Market metrics computed from staging: prices, volumes, time series, returns and listings."""
