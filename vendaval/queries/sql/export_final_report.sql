SELECT 'question_' || question AS section,
       row_number() OVER (PARTITION BY question
                          ORDER BY if(question = 13, label, ''), place, label, sublabel) AS position,
       label, sublabel, value, NULL AS validation_status
FROM ${answer_business_questions}
WHERE metric IN ('valid_clean_rows', 'net_revenue', 'return_rate_pct')
UNION ALL
SELECT section,
       row_number() OVER (
           PARTITION BY section
           ORDER BY if(section IN ('checklist', 'totals'),
                       list_position(['raw_rows', 'exact_duplicate_rows', 'clean_rows',
                                      'revenue_eligible_rows', 'null_required_fields',
                                      'invalid_numeric_values', 'monthly_net', 'category_net',
                                      'product_net', 'region_channel_net', 'monthly_recognized'],
                                     validation_name), 0),
                    validation_name),
       validation_name, '', actual_value, validation_status
FROM ${validate_warehouse}
