-- uses: raw_values AS profiled, text_shares
SELECT * FROM text_shares
