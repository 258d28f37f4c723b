-- Logged runs with the figure that they are judged by; null for runs that cannot be judged.
SELECT *, nullif(CASE WHEN model_family = 'isolation_forest' THEN abs(anomaly_rate - 0.1::DOUBLE)
                      WHEN model_family = 'autoencoder' THEN mean_reconstruction_error
                      WHEN model_family IN ('seasonal', 'arima') THEN forecast_std END, 'NaN'::DOUBLE) AS criterion
FROM model_runs
