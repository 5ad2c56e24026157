-- uses: raw_numbers AS numbers, kernel_densities
SELECT series AS column_name, point_no, x AS position, density FROM kernel_densities
