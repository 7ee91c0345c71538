SELECT * FROM dump_lines
