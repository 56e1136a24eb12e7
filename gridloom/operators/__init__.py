"""Operators over decoded rows: header naming, type inference and parse modes."""
