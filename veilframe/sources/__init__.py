"""Sources and sinks: table folders, landed JSON and workbook files, CSV and JSON exports, JDBC."""
