"""Food and nutrient name search: substring matching, wildcard patterns, synonyms and near-duplicate detection."""
