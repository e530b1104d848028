SELECT file_year, nu_inscricao, broken_rules FROM checked_records WHERE broken_rules <> ''
