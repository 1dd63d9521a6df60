-- with: _segments_parsed
SELECT DISTINCT physical_id FROM _segments_parsed
