"""Column functions: dates, text formatting, URL parameters and array folds."""
