SELECT regexp_replace(COLUMNS(*), '^\p{Zs}+|\p{Zs}+$', '', 'g') FROM feed_records
