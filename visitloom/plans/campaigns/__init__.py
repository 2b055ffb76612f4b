"""Jobs for reporting campaign performance and scoring planned campaigns."""
