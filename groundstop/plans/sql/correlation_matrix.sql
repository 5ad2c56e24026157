-- uses: raw_values AS profiled, pairwise_correlations
SELECT * FROM pairwise_correlations
