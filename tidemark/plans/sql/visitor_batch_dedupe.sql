-- Accepted visitor rows with the one kept row per address marked.
WITH {dates}, {visitor_kept}
SELECT source_file, line_no, email, kept FROM vb WHERE pre_reason IS NULL
