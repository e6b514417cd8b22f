"""Models trained on ratings for prediction, recommendation, segmentation and forecasting."""
