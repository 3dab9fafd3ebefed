SELECT delivery_date, extract_name, file_no, line_text, reason FROM validated_lines WHERE reason IS NOT NULL
