SELECT * EXCLUDE (extract_no) FROM crew_extracts WHERE extract_no = (SELECT min(extract_no) FROM crew_extracts)
