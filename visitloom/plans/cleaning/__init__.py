"""Jobs for inspecting, flattening, cleaning and exporting sessions."""
