"""MLlib models for zone and van clustering, delivery duration and failure risk."""
