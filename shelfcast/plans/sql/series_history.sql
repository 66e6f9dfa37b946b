SELECT * EXCLUDE (base_sum, base_count, signed_discount, deep_cut)
FROM ${numbered_features}
SEMI JOIN (SELECT * FROM service_requests WHERE route = 'history') USING (item_id, store_id)
