SELECT * FROM ({sql:table_read_heat})
