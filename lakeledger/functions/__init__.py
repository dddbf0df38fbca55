"""Column expressions: splitting, number and date grammars, money and KPI labels."""
