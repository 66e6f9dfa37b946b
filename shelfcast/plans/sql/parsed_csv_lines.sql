-- Every delivered data line with a map of its declared columns' texts, and why it is bad, if it is.
WITH layouts (feeds, columns) AS (
    VALUES
        (['orders'], 'order_id long, user_id long, eval_set text, order_number int, order_dow int, '
                     || 'order_hour_of_day int, days_since_prior_order double'),
        (['order_products_prior', 'order_products_train'],
         'order_id long, product_id long, add_to_cart_order int, reordered int'),
        (['products'], 'product_id long, product_name text, aisle_id long, department_id long'),
        (['aisles'], 'aisle_id long, aisle text'),
        (['departments'], 'department_id long, department text'),
        (['calendar'], 'date date, wm_yr_wk int, weekday text, wday int, month int, year int, '
                       || 'd text, event_name_1 text, event_type_1 text, event_name_2 text, '
                       || 'event_type_2 text, snap_CA int, snap_TX int, snap_WI int'),
        (['sell_prices'], 'store_id text, item_id text, wm_yr_wk int, sell_price price')
), declared AS (
    SELECT feed, split_part(entry, ' ', 1) AS name, split_part(entry, ' ', 2) AS kind, place
    FROM layouts, unnest(feeds) AS f (feed),
         unnest(string_split(columns, ', ')) WITH ORDINALITY AS c (entry, place)
), tokens AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS tokens
    FROM inbound_csv_lines
    WHERE line_text <> ''
), split AS (
    SELECT feed, file_name, line_no,
           CASE WHEN array_to_string(tokens, ',') = line_text THEN list_transform(
               tokens, lambda t: if(t[1] = '"', replace(t[2:-2], '""', '"'), t)) END AS fields
    FROM tokens
), cells AS (
    SELECT feed, file_name, line_no, name, kind, place, len(fields) - len(header) AS surplus,
           coalesce(len(list_filter(header, lambda h: h = name)) = 1, false) AS named_once,
           fields[list_position(header, name)] AS field,
           CASE WHEN field NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN field END AS cell
    FROM split
    LEFT JOIN (SELECT feed, file_name, fields AS header FROM split WHERE line_no = 1)
        USING (feed, file_name)
    JOIN declared USING (feed)
    WHERE line_no <> 1
), checked AS (
    SELECT *, cell IS NULL OR CASE kind
        WHEN 'text' THEN true
        WHEN 'int' THEN regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS INT) IS NOT NULL
        WHEN 'long' THEN regexp_full_match(cell, '-?[0-9]+')
            AND try_cast(cell AS BIGINT) IS NOT NULL
        WHEN 'double' THEN regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')
            AND isfinite(try_cast(cell AS DOUBLE))
        WHEN 'price' THEN regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')
            AND try_cast(cell AS DECIMAL(12, 2)) IS NOT NULL
        WHEN 'date' THEN try_cast(cell AS DATE)::TEXT = cell AND len(cell) = 10
    END AS fits
    FROM cells
)
SELECT feed, file_name, line_no,
       CASE WHEN NOT bool_and(named_once) THEN 'bad_header'
            WHEN surplus IS NULL THEN 'bad_quoting'
            WHEN surplus <> 0 THEN 'field_count'
            ELSE 'bad_value:' || lower(arg_min(name, place) FILTER (fits IS NOT TRUE))
       END AS reason,
       reason IS NULL AS good,
       map_from_entries(list((name, cell))) AS cells, count(*) - count(cell) AS null_cells
FROM checked
GROUP BY feed, file_name, line_no, surplus
