"""Generic DataFrame operators with no referral-specific logic. All stay parallel under heavy key skew."""
