-- uses: judged_lines
SELECT file_name, line_no, line, verdict AS reason
FROM judged_lines WHERE verdict NOT IN ('header', 'accepted')
