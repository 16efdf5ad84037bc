SELECT product_id, view_count, unique_users, total_value, conversion_rate, window_start, window_end FROM stats_all
