SELECT universe_id, sheet_no::INT AS sheet_no, n_sheets, state, report_date,
    panel[500 * sheet_no - 499 : 500 * sheet_no] AS panel, top, labels,
    series[500 * sheet_no - 499 : 500 * sheet_no] AS series
FROM (
    SELECT *, ceil(greatest(len(panel), len(series), 1) / 500)::INT AS n_sheets
    FROM (${documents_of_responses})
), generate_series(1, n_sheets) sheets(sheet_no)
