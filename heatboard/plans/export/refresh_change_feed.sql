SELECT code, trade_date,
    CASE WHEN o.rsi IS NULL THEN 'insert' WHEN n.rsi IS NULL THEN 'delete'
         ELSE 'update' END AS change_kind,
    list_filter([
        CASE WHEN o.close_price <> n.close_price THEN 'close_price' END,
        CASE WHEN o.change_pct <> n.change_pct THEN 'change_pct' END,
        CASE WHEN o.dev_5 <> n.dev_5 THEN 'dev_5' END,
        CASE WHEN o.dev_25 <> n.dev_25 THEN 'dev_25' END,
        CASE WHEN o.dev_75 <> n.dev_75 THEN 'dev_75' END,
        CASE WHEN o.rsi <> n.rsi THEN 'rsi' END,
        CASE WHEN o.pct_b <> n.pct_b THEN 'pct_b' END,
        CASE WHEN o.volume_ratio <> n.volume_ratio THEN 'volume_ratio' END
    ], lambda field: field IS NOT NULL) AS changed_fields,
    o.close_price AS old_close, n.close_price AS new_close, o.rsi AS old_rsi, n.rsi AS new_rsi
FROM (${export_indicator_records}) o
FULL JOIN (${refresh_indicator_records}) n USING (code, trade_date)
WHERE change_kind <> 'update' OR len(changed_fields) > 0
