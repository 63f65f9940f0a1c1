"""Model-based and iterative jobs for imputation, clustering and forecasting on the loaded data."""
