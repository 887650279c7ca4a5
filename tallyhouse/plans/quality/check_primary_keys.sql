-- uses: candidate_rows
SELECT table_name, key_text, count(key_text) AS row_count FROM candidate_rows GROUP BY ALL HAVING row_count > 1
