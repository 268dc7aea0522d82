SELECT count(*)::BIGINT AS rows, 13::INTEGER AS columns FROM transfers
