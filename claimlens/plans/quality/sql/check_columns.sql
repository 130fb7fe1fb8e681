SELECT table_name, record_id, column_name, rule FROM {{feed_values}} WHERE rule IS NOT NULL
