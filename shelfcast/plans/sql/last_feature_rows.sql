SELECT * FROM ${numbered_features}
QUALIFY row_no = max(row_no) OVER (PARTITION BY item_id, store_id)
