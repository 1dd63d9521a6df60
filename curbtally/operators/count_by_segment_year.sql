-- with: _dates_parsed
SELECT physical_id, year, count(*)::BIGINT AS n FROM _dates_parsed WHERE year IS NOT NULL GROUP BY ALL
