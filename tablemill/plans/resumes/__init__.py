"""Resume jobs: parsing free text into typed features with salaries in roubles, cleaning, and salary analysis."""
