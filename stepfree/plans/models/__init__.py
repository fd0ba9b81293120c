"""Models for traffic forecasting, imputation, change point detection, station clustering and score prediction."""
