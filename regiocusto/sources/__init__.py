"""Readers that turn landed inputs into typed tables.

``grids`` promotes headers in workbook cell grids, ``payloads`` inventories
and judges landed files, ``html`` extracts links and table rows from pages,
``series_json`` flattens statistics API payloads and ``workbooks`` decodes
workbook bytes into cell grids.
"""
