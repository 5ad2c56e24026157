-- uses: log_delays AS numbers, kernel_densities
SELECT series AS column_name, point_no, x AS log_delay, density FROM kernel_densities
