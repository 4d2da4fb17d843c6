"""Online course answer log: enrichment from content catalogues and analysis of factors linked to correct answers."""
