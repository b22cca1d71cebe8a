"""Readers for raw sales inputs: landed file lines, CSV folders, intake submissions, catalog snapshots."""
