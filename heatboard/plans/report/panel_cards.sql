SELECT universe_id, code, sector_name,
    CASE status WHEN 'overheated' THEN '過熱' WHEN 'undervalued' THEN '割安'
         ELSE '通常' END AS status_label,
    CASE status WHEN 'overheated' THEN '#ffebee' WHEN 'undervalued' THEN '#e3f2fd'
         ELSE '#fff' END AS card_color,
    CASE WHEN change_pct > 0 THEN '+' ELSE '' END
        || regexp_replace(printf('%.2f', round_even(change_pct * 100, 0) / 100), '0\z', '')
        AS change_text,
    CASE direction WHEN 'up' THEN '#d32f2f' WHEN 'down' THEN '#1976d2'
         ELSE '#333' END AS change_color,
    printf('%.1f', round_even(rsi * 10, 0) / 10) AS rsi_text,
    printf('%.2f', round_even(pct_b * 100, 0) / 100) AS pct_b_text
FROM (${status_panel})
