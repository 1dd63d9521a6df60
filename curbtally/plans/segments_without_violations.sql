-- same as: violation_trend_report
-- then:
SELECT physical_id FROM report
WHERE count_2015 = 0 AND count_2016 = 0 AND count_2017 = 0 AND count_2018 = 0 AND count_2019 = 0
