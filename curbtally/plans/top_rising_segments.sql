-- same as: violation_trend_report
-- then:
SELECT row_number() OVER (ORDER BY ols_coef DESC, physical_id)::INTEGER AS rank, physical_id, ols_coef,
       (count_2015 + count_2016 + count_2017 + count_2018 + count_2019)::BIGINT AS total
FROM report ORDER BY ols_coef DESC, physical_id LIMIT 100
