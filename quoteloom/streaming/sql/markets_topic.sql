FROM ({{feed_topics}}) WHERE topic = 'markets'
