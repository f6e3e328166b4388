"""Column-expression helpers: parsing of typed text, calendar columns and display labels."""
