from topicyard.cli import main

main()
