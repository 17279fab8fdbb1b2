"""Property market analytics: time on market, seasonality and activity by town."""
