SELECT *, actual = expected AS passed
FROM (
    SELECT unnest(['clean_rows', 'revenue_eligible_rows', 'total_months']) AS name,
           unnest([total_rows, revenue_eligible_rows, total_months]) AS actual,
           unnest([4998, 4895, 6])::BIGINT AS expected
    FROM ${fact_summary}
)
