WITH keyed (source_table, key) AS (
    SELECT 'subscriptions', instance_id || strftime(view_month, ' %Y-%m') FROM subscriptions
    UNION ALL SELECT 'products', instance_id::VARCHAR FROM products
    UNION ALL SELECT 'accounts', provisioning_account_id::VARCHAR FROM accounts
    UNION ALL SELECT 'positions', accessid || ' ' || epoch_us(gpsrecord_timestamp) FROM positions
), totals AS (
    SELECT source_table, count(keyed.source_table) AS total_rows, count(key) AS complete,
           count(DISTINCT key) AS different
    FROM (SELECT unnest(['subscriptions', 'products', 'accounts', 'positions']) AS source_table)
    LEFT JOIN keyed USING (source_table)
    GROUP BY ALL
), checks (source_table, check_name, failed_rows) AS (
    SELECT source_table, 'null_key', total_rows - complete FROM totals
    UNION ALL SELECT source_table, 'repeated_key', complete - different FROM totals
    UNION ALL SELECT 'subscriptions', 'no_product', count(*)
              FROM subscriptions ANTI JOIN products USING (instance_id)
    UNION ALL SELECT 'subscriptions', 'no_account', count(*)
              FROM subscriptions ANTI JOIN accounts USING (provisioning_account_id)
    UNION ALL SELECT 'subscriptions', 'bad_sim', count(*) FROM subscriptions
              WHERE regexp_full_match(primary_network_name, '[1-9][0-9]*') IS NOT TRUE
    UNION ALL SELECT 'positions', 'bad_coordinates', count(*) FROM positions
              WHERE NOT ${valid_position}
    UNION ALL SELECT 'positions', 'future_time', count(*) FROM positions
              WHERE gpsrecord_timestamp > loaded_at
)
SELECT source_table, check_name, total_rows, failed_rows FROM checks JOIN totals USING (source_table)
