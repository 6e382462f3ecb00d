"""Load cells from manually maintained spreadsheets into typed tables."""
