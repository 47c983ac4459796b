"""DataFrame-to-DataFrame operators: temporal frames, de-duplication, quality,
reports, table maintenance, monitoring and model evaluation."""
