"""Rock-paper-scissors tournament analytics: match results, leaderboards and move history."""
