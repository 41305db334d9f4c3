"""Generic DataFrame operators, parameterized by column name and free of labour market logic."""
