SELECT file_rank, line_no, line FROM reading_lines WHERE strpos(line, 'STN') = 0
