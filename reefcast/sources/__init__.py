"""Inputs: the sales tables, the workbook folder scan and the sheet decoder."""
