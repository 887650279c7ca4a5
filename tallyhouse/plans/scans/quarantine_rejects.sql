-- uses: classified_lines
SELECT line_id, file_name, line_no, line_text, reason FROM classified_lines WHERE reason IS NOT NULL
