"""Readers: landed feed tables, raw landing files, the email CSV text and JDBC."""
