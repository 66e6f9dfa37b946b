SELECT file_name, line_no, cells['product_id']::BIGINT AS product_id,
       cells['product_name'] AS product_name, cells['aisle_id']::BIGINT AS aisle_id,
       cells['department_id']::BIGINT AS department_id
FROM ${parsed_csv_lines}
WHERE feed = 'products' AND good
