"""The jobs over the hospital tables, each a function of a session and a table folder."""
