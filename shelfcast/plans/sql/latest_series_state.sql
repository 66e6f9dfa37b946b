SELECT * EXCLUDE (base_sum, base_count, signed_discount, deep_cut, row_no)
FROM ${last_feature_rows}
