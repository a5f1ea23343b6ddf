"""Machine learning models: valuation, vacant-land scoring, suburb segmentation and volume forecasting."""
