"""Jobs for the leisure-goods shop's transactions: customer histories, spending reports and table loads."""
