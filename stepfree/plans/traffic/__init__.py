"""Traffic time series and station id resolution."""
