SELECT count(trip_miles + trip_total) AS pairs,
       nullif(corr(trip_miles, trip_total), 'NaN'::DOUBLE) AS correlation,
       covar_samp(trip_miles, trip_total) AS covariance,
       nullif(corr(coalesce(trip_miles, 0), coalesce(trip_total, 0)), 'NaN'::DOUBLE) AS correlation_nulls_as_zero
FROM taxi_trips
