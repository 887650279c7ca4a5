"""Models of the corrected daily counts: imputation, clustering, forecasting and epidemic wave fitting."""
